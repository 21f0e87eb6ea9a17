-- uses: capacity_factors
select zone, percentile_no::int as percentile_no, len(factors) as hour_count,
    factors[greatest(1, (percentile_no * len(factors) + 99) // 100)] as capacity_factor
from (
    select zone, list(capacity_factor order by capacity_factor) as factors
    from capacity_factors
    group by rollup (zone)
), range(101) as percentiles (percentile_no)
where factors is not null
