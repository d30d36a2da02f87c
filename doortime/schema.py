"""Column names for the order fields, the model features and prediction files."""

# The 19 order fields as spelled in the CSV header, in file order. Tables use the same names in lower case.
SOURCE_COLUMNS = (
    "ID",
    "Delivery_person_ID",
    "Delivery_person_Age",
    "Delivery_person_Ratings",
    "Restaurant_latitude",
    "Restaurant_longitude",
    "Delivery_location_latitude",
    "Delivery_location_longitude",
    "Order_Date",
    "Time_Orderd",
    "Time_Order_picked",
    "Weatherconditions",
    "Road_traffic_density",
    "Vehicle_condition",
    "Type_of_order",
    "Type_of_vehicle",
    "multiple_deliveries",
    "Festival",
    "City",
)
ORDER_FIELDS = tuple(name.lower() for name in SOURCE_COLUMNS)

# The target's name in the source CSV, in the raw table and in the prediction file header (note the space).
TARGET_SOURCE_COLUMN = "Time_taken(min)"
RAW_TARGET = "time_taken_min"
SUBMISSION_HEADER = ("ID", "Time_taken (min)")

# The 26 model features, in feature vector order.
NUMERIC_FEATURES = (
    "delivery_person_age",
    "delivery_person_ratings",
    "vehicle_condition",
    "multiple_deliveries",
    "restaurant_latitude",
    "restaurant_longitude",
    "distance_km",
    "order_hour",
    "order_minute_of_day",
    "picked_minute_of_day",
    "prep_time_min",
    "weekday",
    "is_weekend",
    "day_of_month",
    "month",
    "age_missing",
    "ratings_missing",
    "order_time_missing",
    "coords_missing",
)
TRAFFIC = "road_traffic_density"
NOMINAL_FEATURES = (
    "weatherconditions",
    "type_of_order",
    "type_of_vehicle",
    "festival",
    "city",
    "driver_city",
)
ORDERED_FEATURES = (*NUMERIC_FEATURES, TRAFFIC)
FEATURES = (*ORDERED_FEATURES, *NOMINAL_FEATURES)

# Traffic levels from lightest to heaviest.
TRAFFIC_LEVELS = ("Low", "Medium", "High", "Jam")

# Label for missing values in reports.
UNKNOWN = "unknown"
