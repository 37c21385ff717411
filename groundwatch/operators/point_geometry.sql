SELECT point_name,
       CASE WHEN x_coord IS NOT NULL AND y_coord IS NOT NULL
            THEN {'lon': x_coord, 'lat': y_coord, 'srid': CAST(4326 AS INTEGER)} END AS geom
FROM monitor_points
