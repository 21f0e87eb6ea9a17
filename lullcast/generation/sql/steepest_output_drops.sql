-- uses: capacity_factors
with drops as (
    select a.zone, a.hour_start, a.mean_wind_mw + a.mean_solar_mw as from_mw,
        b.mean_wind_mw + b.mean_solar_mw as to_mw, from_mw - to_mw as drop_mw
    from capacity_factors as a
    join capacity_factors as b on b.zone = a.zone and b.hour_start = a.hour_start + interval 3 hours
)
select zone,
    row_number() over (partition by zone order by round(drop_mw, 6) desc, hour_start)::int
        as drop_rank,
    hour_start, from_mw, to_mw, drop_mw
from drops
where round(drop_mw, 6) > 0
qualify drop_rank <= 10
