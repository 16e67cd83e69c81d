-- Shape points projected to UTM zone 18 north (EPSG:32618), as common table expressions.
-- The transverse Mercator projection uses the sixth-order Krueger series on WGS84:
-- k0 * A = 6364902.166165086, e = 0.08181919084262149, and alpha 1..6 =
-- 0.0008377318206244698, 7.608527773572307e-07, 1.1976455033294527e-09,
-- 2.4291706072013587e-12, 5.711757677865804e-15, 1.4911177312583895e-17.
tm_1 AS (
  SELECT shape_id, shape_pt_sequence,
         sin(radians(CAST(shape_pt_lat AS DOUBLE))) AS sphi,
         radians(CAST(shape_pt_lon AS DOUBLE) + 75.0) AS lam
  FROM shapes WHERE shape_pt_lat IS NOT NULL AND shape_pt_lon IS NOT NULL),
tm_2 AS (
  SELECT shape_id, shape_pt_sequence, lam,
         sinh(atanh(sphi) - 0.08181919084262149 * atanh(0.08181919084262149 * sphi)) AS tau
  FROM tm_1),
tm_3 AS (
  SELECT shape_id, shape_pt_sequence, atan2(tau, cos(lam)) AS xi,
         atanh(sin(lam) / sqrt(1.0 + tau * tau)) AS eta
  FROM tm_2),
projected_shapes AS (
  SELECT shape_id, shape_pt_sequence,
    500000.0 + 6364902.166165086 * (eta
      + 0.0008377318206244698 * cos(2.0 * xi) * sinh(2.0 * eta)
      + 7.608527773572307e-07 * cos(4.0 * xi) * sinh(4.0 * eta)
      + 1.1976455033294527e-09 * cos(6.0 * xi) * sinh(6.0 * eta)
      + 2.4291706072013587e-12 * cos(8.0 * xi) * sinh(8.0 * eta)
      + 5.711757677865804e-15 * cos(10.0 * xi) * sinh(10.0 * eta)
      + 1.4911177312583895e-17 * cos(12.0 * xi) * sinh(12.0 * eta)) AS x,
    6364902.166165086 * (xi
      + 0.0008377318206244698 * sin(2.0 * xi) * cosh(2.0 * eta)
      + 7.608527773572307e-07 * sin(4.0 * xi) * cosh(4.0 * eta)
      + 1.1976455033294527e-09 * sin(6.0 * xi) * cosh(6.0 * eta)
      + 2.4291706072013587e-12 * sin(8.0 * xi) * cosh(8.0 * eta)
      + 5.711757677865804e-15 * sin(10.0 * xi) * cosh(10.0 * eta)
      + 1.4911177312583895e-17 * sin(12.0 * xi) * cosh(12.0 * eta)) AS y
  FROM tm_3)
