"""Small demonstration tables used as test inputs, with hand-checkable properties."""

HOUSES_SCHEMA = "id int, tax int, bedroom int, bath double, price int, size int, lot int"
HOUSES = [
    (1, 590, 2, 1.0, 50000, 770, 22100),
    (2, 1050, 3, 2.0, 85000, 1410, 12000),
    (3, 20, 3, 1.0, 22500, 1060, 3500),
    (4, 870, 2, 2.0, 90000, 1300, 17500),
    (5, 1320, 3, 2.0, 133000, 1500, 30000),
    (6, 1350, 2, 1.0, 90500, 820, 25700),
    (7, 2790, 3, 2.5, 260000, 2130, 25000),
    (8, 680, 2, 1.0, 142500, 1170, 22000),
    (9, 1840, 3, 2.0, 160000, 1500, 19000),
    (10, 3680, 4, 2.0, 240000, 2790, 20000),
    (11, 1660, 3, 1.0, 87000, 1030, 17500),
    (12, 1620, 3, 2.0, 118600, 1250, 20000),
    (13, 3100, 3, 2.0, 140000, 1760, 38000),
    (14, 2070, 2, 3.0, 148000, 1550, 14000),
    (15, 650, 3, 1.5, 65000, 1450, 12000),
]

PATIENTS_SCHEMA = "id int, second_attack int, treatment int, trait_anxiety int"
PATIENTS = [
    (1, 1, 1, 70), (3, 1, 1, 50), (5, 1, 0, 40), (7, 1, 0, 75), (9, 1, 0, 70),
    (11, 0, 1, 65), (13, 0, 1, 45), (15, 0, 1, 40), (17, 0, 0, 55), (19, 0, 0, 50),
    (2, 1, 1, 80), (4, 1, 0, 60), (6, 1, 0, 65), (8, 1, 0, 80), (10, 1, 0, 60),
    (12, 0, 1, 50), (14, 0, 1, 35), (16, 0, 1, 50), (18, 0, 0, 45), (20, 0, 0, 60),
]

KM_SCHEMA = "pid int, points array<double>"
_KM_ROWS = [
    (1, [14.23, 1.71, 2.43, 15.6, 127, 2.8, 3.0600, 0.2800, 2.29, 5.64, 1.04, 3.92, 1065]),
    (2, [13.2, 1.78, 2.14, 11.2, 1, 2.65, 2.76, 0.26, 1.28, 4.38, 1.05, 3.49, 1050]),
    (3, [13.16, 2.36, 2.67, 18.6, 101, 2.8, 3.24, 0.3, 2.81, 5.6799, 1.03, 3.17, 1185]),
    (4, [14.37, 1.95, 2.5, 16.8, 113, 3.85, 3.49, 0.24, 2.18, 7.8, 0.86, 3.45, 1480]),
    (5, [13.24, 2.59, 2.87, 21, 118, 2.8, 2.69, 0.39, 1.82, 4.32, 1.04, 2.93, 735]),
    (6, [14.2, 1.76, 2.45, 15.2, 112, 3.27, 3.39, 0.34, 1.97, 6.75, 1.05, 2.85, 1450]),
    (7, [14.39, 1.87, 2.45, 14.6, 96, 2.5, 2.52, 0.3, 1.98, 5.25, 1.02, 3.58, 1290]),
    (8, [14.06, 2.15, 2.61, 17.6, 121, 2.6, 2.51, 0.31, 1.25, 5.05, 1.06, 3.58, 1295]),
    (9, [14.83, 1.64, 2.17, 14, 97, 2.8, 2.98, 0.29, 1.98, 5.2, 1.08, 2.85, 1045]),
    (10, [13.86, 1.35, 2.27, 16, 98, 2.98, 3.15, 0.22, 1.8500, 7.2199, 1.01, 3.55, 1045]),
]
KM_SAMPLE = [(pid, [float(v) for v in pts]) for pid, pts in _KM_ROWS]

ARRAYS_SCHEMA = "id int, array1 array<int>, array2 array<int>"
ARRAYS = [
    (1, [1, 2, 3, 4, 5, 6, 7, 8, 9], [9, 8, 7, 6, 5, 4, 3, 2, 1]),
    (2, [1, 1, 0, 1, 1, 2, 3, 99, 8], [0, 0, 0, -5, 4, 1, 1, 7, 6]),
]

TEXTS = [
    (1, "At eight o'clock on Thursday morning, Arthur didn't feel very good."),
    (2, "John took a nice leisurely stroll in the park."),
]


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)
