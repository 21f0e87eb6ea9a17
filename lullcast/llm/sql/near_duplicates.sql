-- Holds where no doc_id is null or repeated.
with recursive words as (
    select doc_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), shingles as (
    select distinct doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') for i in range(1, greatest(len(words) - 3, 2))
    ]) as shingle
    from words
    where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents
    left join shingles using (doc_id)
    group by doc_id
), links as (
    select a, b
    from (
        select x.doc_id as a, y.doc_id as b, count(*) as shared
        from shingles as x
        join shingles as y using (shingle)
        group by all
    )
    join sizes as x on x.doc_id = a
    join sizes as y on y.doc_id = b
    where 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reachable as (
    select doc_id, doc_id as other from documents
    union
    select doc_id, b from reachable join links on a = other
)
select doc_id, n_shingles, min(other) as component_id, doc_id = component_id as kept
from sizes
join reachable using (doc_id)
group by doc_id, n_shingles
