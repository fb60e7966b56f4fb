-- The buckets of days overdue, with their first and last day.
SELECT * FROM (VALUES
    ('NOT_DUE', -9999999, 0), ('1-30', 1, 30), ('31-60', 31, 60), ('61-90', 61, 90), ('91-180', 91, 180),
    ('OVER_180', 181, 9999999)
) AS buckets(overdue_bucket, low, high)
