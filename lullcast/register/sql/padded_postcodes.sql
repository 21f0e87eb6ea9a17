select repeat('0', 5 - length(plz)) || plz as plz,
    last(lat order by line_no) as lat, last(lng order by line_no) as lng, count(*) as line_count
from postcode_centroids
where plz <> ''
group by 1
