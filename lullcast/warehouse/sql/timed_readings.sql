-- uses: staged_generation
select *, wind_onshore_mw + ifnull(wind_offshore_mw, 0) as actual_wind_mw,
    solar_mw as actual_solar_mw
from staged_generation
where valid_time is not null
