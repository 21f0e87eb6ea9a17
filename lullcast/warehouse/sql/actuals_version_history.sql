-- uses: timed_readings
with pulls as (
    select distinct on (zone, valid_time, ingest_ts)
        zone, valid_time, ingest_ts, actual_wind_mw as wind, actual_solar_mw as solar
    from timed_readings
    order by wind desc nulls last, solar desc nulls last
), marked as (
    select *,
        lag(ingest_ts) over w is null
        or (wind is null) <> (lag(wind) over w is null)
        or (solar is null) <> (lag(solar) over w is null)
        or abs(wind - lag(wind) over w) > 1e-6
        or abs(solar - lag(solar) over w) > 1e-6 as starts
    from pulls
    window w as (partition by zone, valid_time order by ingest_ts)
), numbered as (
    select *, count(*) filter (starts) over (partition by zone, valid_time order by ingest_ts) as n
    from marked
)
select
    zone, valid_time, n::int as version_no, min(ingest_ts) as known_from,
    lead(min(ingest_ts)) over (partition by zone, valid_time order by n) as known_to,
    count(*) as pulls,
    first(wind order by ingest_ts) as actual_wind_mw,
    first(solar order by ingest_ts) as actual_solar_mw
from numbered
group by zone, valid_time, n
