-- uses: same_day_examples
with examples as (
    select zone, direct_radiation_weighted as x, diffuse_radiation_weighted as z,
        actual_solar_mw as y
    from same_day_examples
    where x + z + y is not null
), sums as (
    select zone, count(*) as n, sum(x * x) as xx, sum(z * z) as zz, sum(x * z) as xz,
        sum(x * y) as xy, sum(z * y) as zy
    from examples
    group by zone
), fits as (
    select zone, (xy * zz - zy * xz) / (xx * zz - xz * xz) as a, (zy - a * xz) / zz as b
    from sums
    where n >= 10 and xz * xz < 0.999999 * xx * zz
)
select zone, count(*) as example_count, a as direct_yield, b as diffuse_yield,
    sqrt(avg((y - a * x - b * z) ^ 2)) as rmse
from examples
left join fits using (zone)
group by zone, a, b
