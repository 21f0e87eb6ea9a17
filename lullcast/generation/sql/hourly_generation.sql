-- uses: current_generation
select zone, measure[:-4] as series, date_trunc('hour', valid_time) as hour_start,
    count(*) as readings, avg(mw) as mean_mw
from (unpivot current_generation on columns('_mw$') into name measure value mw)
group by all
