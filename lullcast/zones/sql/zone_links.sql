with listed as (
    select distinct zone, regexp_replace(entry, '^\s+|\s+$', '', 'g') as neighbour
    from bidding_zones, unnest(string_split(neighbours, ',')) as entries (entry)
)
select least(zone, neighbour) as zone_a, greatest(zone, neighbour) as zone_b,
    count(*) = 2 as is_mutual
from listed
where neighbour not in ('', zone) and neighbour in (select zone from bidding_zones)
group by all
