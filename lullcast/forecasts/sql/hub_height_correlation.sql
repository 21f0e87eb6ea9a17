-- uses: forecast_vs_actual
with paired as (
    select zone, (lead_seconds // 86400)::int as lead_day,
        replace(weighted, '_weighted', '') as variable_name, x,
        if(weighted like 'wind%', actual_wind_mw, actual_solar_mw) as y
    from (unpivot forecast_vs_actual on columns('_weighted$') into name weighted value x)
    where lead_seconds >= 0 and y is not null
)
select zone, lead_day, variable_name, count(*) as pairs,
    case when pairs >= 3 and least(max(x) - min(x), max(y) - min(y)) >= 1e-9
        then corr(x, y)
    end as correlation
from paired
group by zone, lead_day, variable_name
