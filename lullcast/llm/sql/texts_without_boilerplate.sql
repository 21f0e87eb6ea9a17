with numbered as (
    select *, row_number() over () as row_no, string_split(ifnull(text, ''), chr(10)) as lines
    from documents
), split as (
    select row_no, source, unnest(lines) as line, generate_subscripts(lines, 1) as place
    from numbered
), judged as (
    select *, trim(line, ' ' || chr(9) || chr(13)) as bare,
        bare != '' and count(distinct nullif(source, '')) over (partition by bare) >= 10 as goes
    from split
), rebuilt as (
    select row_no, count(*) filter (goes) as removed_lines,
        ifnull(string_agg(line, chr(10) order by place) filter (not goes), '') as remaining
    from judged
    group by row_no
)
select doc_id, source, if(removed_lines = 0, text, remaining) as text,
    length(remaining) as n_chars, removed_lines
from numbered
join rebuilt using (row_no)
