-- uses: unit_register_load
select
    floor(latitude * 2 + 0.5) / 2 as lat, floor(longitude * 2 + 0.5) / 2 as lon,
    (row_number() over (order by lat, lon) - 1)::int as cell_no,
    sum(if(technology = 'wind', capacity_mw, 0)) as wind_mw,
    sum(if(technology = 'solar', capacity_mw, 0)) as solar_mw,
    count(*) as units
from unit_register_load
group by lat, lon
