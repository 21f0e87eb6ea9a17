-- uses: power_forecast, capacity_factors
select p.*, a.capacity_factor as outcome, a.is_low as was_low,
    p.wind_factor - a.wind_factor as wind,
    p.solar_factor - a.solar_factor as solar,
    p.capacity_factor - a.capacity_factor as combined
from power_forecast as p
join capacity_factors as a on a.zone = p.zone and a.hour_start = p.valid_time
where lead_day >= 0
