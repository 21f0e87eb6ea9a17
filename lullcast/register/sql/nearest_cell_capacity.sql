-- uses: unit_register_load
with nearest as (
    select distinct on (record_id) record_id, zone, cell_no,
        floor(0.5 + 2 * 6371000 * asin(sqrt(least(1,
            sin(radians(lat - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ^ 2
        ))))::bigint as metres
    from unit_register_load
    join grid_cells on lat between latitude - 1 and latitude + 1
    where abs(latitude) <= 90 and abs(longitude) <= 180 and metres <= 50000
    order by metres, zone, cell_no
)
select
    zone, cell_no, count(*) as units,
    sum(if(technology = 'wind', capacity_mw, 0)) as wind_mw,
    sum(if(technology = 'solar', capacity_mw, 0)) as solar_mw,
    max(metres) as max_distance_m
from unit_register_load
left join nearest using (record_id)
group by all
