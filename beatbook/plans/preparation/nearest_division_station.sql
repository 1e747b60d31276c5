SELECT dr_no, division, lat, lon, station_id, distance_km
FROM reports JOIN division_stations USING (lat, lon, area)
