-- uses: unit_register_load
select *, capacity_mw / nullif(sum(capacity_mw) over (partition by technology), 0) as capacity_share
from (
    select technology, location_source, count(*) as units, sum(capacity_mw) as capacity_mw
    from unit_register_load
    group by all
)
