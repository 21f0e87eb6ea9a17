-- uses: actuals_version_history
with instants as (
    select zone, sum(pulls) as pulls, count(*) > 1 as is_revised,
        (epoch_us(max(known_from)) - epoch_us(min(known_from))) / 36e8 as hours,
        abs(last(actual_wind_mw order by version_no) - first(actual_wind_mw order by version_no))
            as wind,
        abs(last(actual_solar_mw order by version_no) - first(actual_solar_mw order by version_no))
            as solar
    from actuals_version_history
    group by zone, valid_time
)
select
    zone, count(*) as instants,
    count(*) filter (pulls > 1) as pulled_again,
    count(*) filter (is_revised) as revised,
    avg(wind) filter (is_revised) as mean_wind_change_mw,
    avg(solar) filter (is_revised) as mean_solar_change_mw,
    avg(hours) filter (is_revised) as mean_settling_hours,
    max(hours) filter (is_revised) as max_settling_hours
from instants
group by zone
