with pulls as (
    select zone, ingest_ts, count(*) as row_count, count(valid_time) as timed_rows,
        list(distinct [lat, lon]) as cell_list, count(distinct valid_time) as hour_count,
        count(distinct (lat, lon, valid_time)) filter (valid_time is not null) as slots,
        sum(7 - list_count([*columns('^wind_speed_|_radiation$')]))::bigint as null_values
    from raw_weather
    group by zone, ingest_ts
), chained as (
    select *, lag(cell_list, 1, []) over (partition by zone order by ingest_ts) as previous
    from pulls
)
select
    zone, ingest_ts, row_count, row_count - timed_rows as untimed_rows,
    len(cell_list) as cells, hour_count, cells * hour_count - slots as missing_slots,
    timed_rows - slots as surplus_rows, null_values,
    len([cell for cell in previous if not list_contains(cell_list, cell)]) as lost_cells
from chained
