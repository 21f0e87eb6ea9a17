-- uses: unit_register_load
select *,
    sum(added_mw) over (partition by technology order by start_month nulls first) as installed_mw
from (
    select u.technology,
        case when regexp_full_match(start_text, '\d{4}-\d\d-\d\d')
            then date_trunc('month', try_cast(start_text as date))::date
        end as start_month,
        count(*) as units, sum(u.capacity_mw) as added_mw
    from unit_register_load as u
    join record_fields using (record_id)
    group by all
)
