-- uses: forecast_vs_actual
select * from forecast_vs_actual where lead_seconds between 0 and 86399
