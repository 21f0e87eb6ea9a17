-- uses: assessed_records
select
    file_name,
    row_number() over (
        order by try_cast(regexp_extract(file_name, '\d+') as hugeint) nulls first, file_name
    )::int as file_order,
    count(*) filter (outcome = 'unread') as unread,
    count(*) - unread as total,
    count(*) filter (outcome = 'wrong_status') as wrong_status,
    count(*) filter (outcome = 'missing_capacity') as missing_capacity,
    count(*) filter (outcome = 'bad_number') as bad_number,
    count(*) filter (outcome in ('plz_centroid', 'no_location')) as missing_coords,
    count(*) filter (outcome = 'plz_centroid') as recovered,
    total - wrong_status - missing_capacity - bad_number - missing_coords + recovered as kept
from assessed_records
where file_name is not null
group by file_name
