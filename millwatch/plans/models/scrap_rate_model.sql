WITH examples AS MATERIALIZED (
    SELECT good_units::BIGINT + scrap_units AS w, least(greatest((temperature - 50) / 100, 0), 0.3) AS h,
           least(abs(speed - 1000) / 1000, 0.2) AS d, scrap_units / w AS y
    FROM readings
    WHERE state = 'RUNNING' AND alarm IS NOT TRUE AND isfinite(temperature) AND isfinite(speed)
      AND good_units >= 0 AND scrap_units >= 0 AND w > 0
), centred AS (
    SELECT *, h - sum(w * h) OVER () / sum(w) OVER () AS hc, d - sum(w * d) OVER () / sum(w) OVER () AS dc,
           y - sum(w * y) OVER () / sum(w) OVER () AS yc
    FROM examples
), fitted AS (
    SELECT *, sum(w * hc * hc) OVER () AS hh, sum(w * dc * dc) OVER () AS dd, sum(w * hc * dc) OVER () AS hd,
           sum(w * hc * yc) OVER () AS hy, sum(w * dc * yc) OVER () AS dy,
           if(least(hh, dd) > 1e-20 AND hh * dd - hd * hd > 1e-10 * hh * dd, hh * dd - hd * hd, NULL) AS determinant,
           (dd * hy - hd * dy) / determinant AS by_heat, (hh * dy - hd * hy) / determinant AS by_speed
    FROM centred
)
SELECT count(*) AS examples, coalesce(sum(w), 0)::BIGINT AS units,
       sum(w * (y - by_heat * h - by_speed * d)) / sum(w) AS intercept,
       max(by_heat) AS heat_effect, max(by_speed) AS speed_effect,
       sqrt(sum(w * (yc - by_heat * hc - by_speed * dc) ^ 2) / sum(w)) AS rmse
FROM fitted
