select
    zone, count(*)::int as cells,
    string_agg(lat::varchar, ',' order by cell_no) as latitudes,
    string_agg(lon::varchar, ',' order by cell_no) as longitudes,
    'wind_speed_10m,wind_speed_80m,wind_speed_120m,wind_speed_180m,'
        || 'shortwave_radiation,direct_radiation,diffuse_radiation' as hourly,
    16 as forecast_days, 'GMT' as time_zone
from grid_cells
group by zone
