WITH s AS (SELECT min(lot_area) AS lo_lot_area, max(lot_area) AS hi_lot_area, min(quality_grade) AS lo_quality_grade, max(quality_grade) AS hi_quality_grade, min(condition_grade) AS lo_condition_grade, max(condition_grade) AS hi_condition_grade, min(basement_sqft) AS lo_basement_sqft, max(basement_sqft) AS hi_basement_sqft, min(full_baths) AS lo_full_baths, max(full_baths) AS hi_full_baths, min(public_utilities) AS lo_public_utilities, max(public_utilities) AS hi_public_utilities, min(bedrooms) AS lo_bedrooms, max(bedrooms) AS hi_bedrooms, min(rooms_total) AS lo_rooms_total, max(rooms_total) AS hi_rooms_total, min(fireplaces) AS lo_fireplaces, max(fireplaces) AS hi_fireplaces, min(garage_sqft) AS lo_garage_sqft, max(garage_sqft) AS hi_garage_sqft FROM house_listings)
SELECT h.listing_id,
       CASE WHEN s.hi_lot_area = s.lo_lot_area THEN CASE WHEN h.lot_area IS NOT NULL THEN 0.0 END ELSE (CAST(h.lot_area AS DOUBLE) - s.lo_lot_area) / (s.hi_lot_area - s.lo_lot_area) END AS lot_area,
       CASE WHEN s.hi_quality_grade = s.lo_quality_grade THEN CASE WHEN h.quality_grade IS NOT NULL THEN 0.0 END ELSE (CAST(h.quality_grade AS DOUBLE) - s.lo_quality_grade) / (s.hi_quality_grade - s.lo_quality_grade) END AS quality_grade,
       CASE WHEN s.hi_condition_grade = s.lo_condition_grade THEN CASE WHEN h.condition_grade IS NOT NULL THEN 0.0 END ELSE (CAST(h.condition_grade AS DOUBLE) - s.lo_condition_grade) / (s.hi_condition_grade - s.lo_condition_grade) END AS condition_grade,
       CASE WHEN s.hi_basement_sqft = s.lo_basement_sqft THEN CASE WHEN h.basement_sqft IS NOT NULL THEN 0.0 END ELSE (CAST(h.basement_sqft AS DOUBLE) - s.lo_basement_sqft) / (s.hi_basement_sqft - s.lo_basement_sqft) END AS basement_sqft,
       CASE WHEN s.hi_full_baths = s.lo_full_baths THEN CASE WHEN h.full_baths IS NOT NULL THEN 0.0 END ELSE (CAST(h.full_baths AS DOUBLE) - s.lo_full_baths) / (s.hi_full_baths - s.lo_full_baths) END AS full_baths,
       CASE WHEN s.hi_public_utilities = s.lo_public_utilities THEN CASE WHEN h.public_utilities IS NOT NULL THEN 0.0 END ELSE (CAST(h.public_utilities AS DOUBLE) - s.lo_public_utilities) / (s.hi_public_utilities - s.lo_public_utilities) END AS public_utilities,
       CASE WHEN s.hi_bedrooms = s.lo_bedrooms THEN CASE WHEN h.bedrooms IS NOT NULL THEN 0.0 END ELSE (CAST(h.bedrooms AS DOUBLE) - s.lo_bedrooms) / (s.hi_bedrooms - s.lo_bedrooms) END AS bedrooms,
       CASE WHEN s.hi_rooms_total = s.lo_rooms_total THEN CASE WHEN h.rooms_total IS NOT NULL THEN 0.0 END ELSE (CAST(h.rooms_total AS DOUBLE) - s.lo_rooms_total) / (s.hi_rooms_total - s.lo_rooms_total) END AS rooms_total,
       CASE WHEN s.hi_fireplaces = s.lo_fireplaces THEN CASE WHEN h.fireplaces IS NOT NULL THEN 0.0 END ELSE (CAST(h.fireplaces AS DOUBLE) - s.lo_fireplaces) / (s.hi_fireplaces - s.lo_fireplaces) END AS fireplaces,
       CASE WHEN s.hi_garage_sqft = s.lo_garage_sqft THEN CASE WHEN h.garage_sqft IS NOT NULL THEN 0.0 END ELSE (CAST(h.garage_sqft AS DOUBLE) - s.lo_garage_sqft) / (s.hi_garage_sqft - s.lo_garage_sqft) END AS garage_sqft,
       h.above_median
FROM house_listings h, s
