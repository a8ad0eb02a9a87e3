SELECT room_type, CAST(count(price) AS BIGINT) AS n, avg(price) AS mean,
    CASE WHEN count(price) >= 2 THEN avg(price) - (CASE WHEN (count(price) - 1) < 1 THEN NULL WHEN (count(price) - 1) < 30 THEN list_extract([12.7062047362, 4.30265272975, 3.18244630528, 2.77644510520, 2.57058183564, 2.44691185114, 2.36462425159, 2.30600413520, 2.26215716280, 2.22813885199, 2.20098516009, 2.17881282967, 2.16036865646, 2.14478668792, 2.13144954556, 2.11990529922, 2.10981557783, 2.10092204024, 2.09302405441, 2.08596344727, 2.07961384473, 2.07387306790, 2.06865761042, 2.06389856163, 2.05953855275, 2.05552943864, 2.05183051648, 2.04840714180, 2.04522964213], CAST((count(price) - 1) AS INTEGER)) ELSE CAST(1.959963984540054 AS DOUBLE) + (pow(CAST(1.959963984540054 AS DOUBLE),3) + CAST(1.959963984540054 AS DOUBLE)) / 4 / (count(price) - 1) + (5*pow(CAST(1.959963984540054 AS DOUBLE),5) + 16*pow(CAST(1.959963984540054 AS DOUBLE),3) + 3*CAST(1.959963984540054 AS DOUBLE)) / 96 / pow((count(price) - 1),2) + (3*pow(CAST(1.959963984540054 AS DOUBLE),7) + 19*pow(CAST(1.959963984540054 AS DOUBLE),5) + 17*pow(CAST(1.959963984540054 AS DOUBLE),3) - 15*CAST(1.959963984540054 AS DOUBLE)) / 384 / pow((count(price) - 1),3) + (79*pow(CAST(1.959963984540054 AS DOUBLE),9) + 776*pow(CAST(1.959963984540054 AS DOUBLE),7) + 1482*pow(CAST(1.959963984540054 AS DOUBLE),5) - 1920*pow(CAST(1.959963984540054 AS DOUBLE),3) - 945*CAST(1.959963984540054 AS DOUBLE)) / 92160 / pow((count(price) - 1),4) END) * stddev_samp(price) / sqrt(count(price)) END AS ci_low,
    CASE WHEN count(price) >= 2 THEN avg(price) + (CASE WHEN (count(price) - 1) < 1 THEN NULL WHEN (count(price) - 1) < 30 THEN list_extract([12.7062047362, 4.30265272975, 3.18244630528, 2.77644510520, 2.57058183564, 2.44691185114, 2.36462425159, 2.30600413520, 2.26215716280, 2.22813885199, 2.20098516009, 2.17881282967, 2.16036865646, 2.14478668792, 2.13144954556, 2.11990529922, 2.10981557783, 2.10092204024, 2.09302405441, 2.08596344727, 2.07961384473, 2.07387306790, 2.06865761042, 2.06389856163, 2.05953855275, 2.05552943864, 2.05183051648, 2.04840714180, 2.04522964213], CAST((count(price) - 1) AS INTEGER)) ELSE CAST(1.959963984540054 AS DOUBLE) + (pow(CAST(1.959963984540054 AS DOUBLE),3) + CAST(1.959963984540054 AS DOUBLE)) / 4 / (count(price) - 1) + (5*pow(CAST(1.959963984540054 AS DOUBLE),5) + 16*pow(CAST(1.959963984540054 AS DOUBLE),3) + 3*CAST(1.959963984540054 AS DOUBLE)) / 96 / pow((count(price) - 1),2) + (3*pow(CAST(1.959963984540054 AS DOUBLE),7) + 19*pow(CAST(1.959963984540054 AS DOUBLE),5) + 17*pow(CAST(1.959963984540054 AS DOUBLE),3) - 15*CAST(1.959963984540054 AS DOUBLE)) / 384 / pow((count(price) - 1),3) + (79*pow(CAST(1.959963984540054 AS DOUBLE),9) + 776*pow(CAST(1.959963984540054 AS DOUBLE),7) + 1482*pow(CAST(1.959963984540054 AS DOUBLE),5) - 1920*pow(CAST(1.959963984540054 AS DOUBLE),3) - 945*CAST(1.959963984540054 AS DOUBLE)) / 92160 / pow((count(price) - 1),4) END) * stddev_samp(price) / sqrt(count(price)) END AS ci_high
FROM listings_summary WHERE room_type IS NOT NULL  GROUP BY room_type
