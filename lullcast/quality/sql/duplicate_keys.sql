select 'raw_weather' as source_name, zone, valid_time, ingest_ts, lat, lon,
    count(*) as row_count, count(distinct w) as variants
from raw_weather as w
group by all
having row_count > 1
union all
select 'raw_generation', zone, valid_time, ingest_ts, null, null, count(*), count(distinct g)
from raw_generation as g
group by all
having count(*) > 1
