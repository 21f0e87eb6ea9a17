select zone, sum(wind_mw) as wind_mw, sum(solar_mw) as solar_mw, sum(wind_mw + solar_mw) as both_mw
from grid_cells
group by zone
