-- The category of the column delay_seconds.
CASE WHEN delay_seconds <= 0 THEN 'on_time' WHEN delay_seconds <= 300 THEN 'minor'
     WHEN delay_seconds <= 900 THEN 'moderate' ELSE 'severe' END
