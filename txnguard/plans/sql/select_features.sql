-- The 32 model features in order.
SELECT * FROM (VALUES
  (1, 'v1'),
  (2, 'v2'),
  (3, 'v3'),
  (4, 'v4'),
  (5, 'v5'),
  (6, 'v6'),
  (7, 'v7'),
  (8, 'v8'),
  (9, 'v9'),
  (10, 'v10'),
  (11, 'v11'),
  (12, 'v12'),
  (13, 'v13'),
  (14, 'v14'),
  (15, 'v15'),
  (16, 'v16'),
  (17, 'v17'),
  (18, 'v18'),
  (19, 'v19'),
  (20, 'v20'),
  (21, 'v21'),
  (22, 'v22'),
  (23, 'v23'),
  (24, 'v24'),
  (25, 'v25'),
  (26, 'v26'),
  (27, 'v27'),
  (28, 'v28'),
  (29, 'amount'),
  (30, 'time_seconds'),
  (31, 'amount_log'),
  (32, 'is_weekend_approx')
) AS f(position, feature)
