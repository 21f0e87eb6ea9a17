-- uses: forecast_outcomes
select zone, technology, lead_day, count(*) as pairs,
    avg(error) as bias, avg(abs(error)) as mae, sqrt(avg(error ^ 2)) as rmse
from (unpivot forecast_outcomes on wind, solar, combined into name technology value error)
group by all
