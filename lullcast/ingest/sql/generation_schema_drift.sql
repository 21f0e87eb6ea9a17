-- uses: report_rows, staged_headers
with wanted as (
    select zone, header from (select distinct zone from report_rows), staged_headers
    union
    select zone, header from report_rows where header <> ''
), zones as (
    select zone, count(distinct pulled_at) as pulls from report_rows group by zone
)
select
    zone, header, header in (from staged_headers) as is_staged,
    count(distinct pulled_at) as pulls_with, pulls - pulls_with as pulls_without,
    min(pulled_at) as first_seen, max(pulled_at) as last_seen
from wanted
join zones using (zone)
left join report_rows using (zone, header)
group by zone, header, pulls
