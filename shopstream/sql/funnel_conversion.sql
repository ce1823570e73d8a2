-- The funnel_conversion mart.
SELECT * FROM funnel_conversion
