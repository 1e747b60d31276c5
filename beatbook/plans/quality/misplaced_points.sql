WITH far AS (
  SELECT dr_no, lat, lon, distance_km FROM reports JOIN site_choices USING (lat, lon)
  WHERE choice = 1 AND distance_km > 50
),
repairs AS (
  SELECT lat, lon, slip, meant_lat, meant_lon, 12742 * asin(least(1, sqrt(abs(
    sin(radians(site_lat - meant_lat) / 2) ** 2
    + cos(radians(meant_lat)) * cos(radians(site_lat)) * sin(radians(site_lon - meant_lon) / 2) ** 2
  )))) AS km
  FROM far, sites, LATERAL (
    VALUES ('swapped', lon, lat), ('lat_sign', -lat, lon), ('lon_sign', lat, -lon),
      ('both_signs', -lat, -lon)
  ) AS guesses (slip, meant_lat, meant_lon)
  WHERE km <= 50
  QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY km, slip) = 1
)
SELECT far.*, slip, meant_lat, meant_lon FROM far LEFT JOIN repairs USING (lat, lon)
