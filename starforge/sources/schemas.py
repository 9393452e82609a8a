"""Declared schemas of the five raw inputs of the review warehouse.

Every field is nullable. Only the columns the warehouse uses are declared;
readers given these schemas prune everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 amenity attributes copied through as unparsed text, in the column
# order of the attribute dimension.
PLAIN_ATTRIBUTES = (
    "AgesAllowed", "Alcohol", "BestNights", "BikeParking", "BusinessAcceptsBitcoin",
    "BusinessAcceptsCreditCards", "ByAppointmentOnly", "BYOB", "BYOBCorkage", "Caters",
    "CoatCheck", "Corkage", "DietaryRestrictions", "DogsAllowed", "DriveThru",
    "GoodForDancing", "GoodForKids", "HappyHour", "HasTV", "Music", "NoiseLevel",
    "OutdoorSeating", "RestaurantsAttire", "RestaurantsDelivery", "RestaurantsGoodForGroups",
    "RestaurantsPriceRange2", "RestaurantsReservations", "RestaurantsTableService",
    "RestaurantsTakeOut", "Smoking", "WheelchairAccessible", "WiFi",
)

# Attributes whose text holds a small record of boolean flags, with the flag
# names of each record in output order.
EMBEDDED_RECORDS = {
    "BusinessParking": ("garage", "street", "validated", "lot", "valet"),
    "Ambience": (
        "romantic", "intimate", "touristy", "hipster", "divey",
        "classy", "trendy", "upscale", "casual",
    ),
    "GoodForMeal": ("dessert", "latenight", "lunch", "dinner", "brunch", "breakfast"),
}

OPEN_24_HOURS = "Open24Hours"

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# The six fields that together identify a location.
LOCATION_COLUMNS = ("latitude", "longitude", "state", "city", "postal_code", "address")

ATTRIBUTE_FIELDS = tuple(sorted((*PLAIN_ATTRIBUTES, *EMBEDDED_RECORDS, OPEN_24_HOURS)))

ATTRIBUTES_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in ATTRIBUTE_FIELDS])
HOURS_TYPE = T.StructType([T.StructField(d, T.StringType()) for d in sorted(WEEKDAYS)])

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("attributes", ATTRIBUTES_TYPE),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", HOURS_TYPE),
])

REVIEWER_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("fans", T.IntegerType()),
    T.StructField("average_stars", T.DoubleType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.DateType()),
])

# Tips arrive as raw text fields, exactly as they stand in the CSV export.
TIP_RAW_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("compliment_count", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

CHECKIN_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

INPUT_SCHEMAS = {
    "business": BUSINESS_SCHEMA,
    "reviewer": REVIEWER_SCHEMA,
    "review": REVIEW_SCHEMA,
    "tip": TIP_RAW_SCHEMA,
    "checkin": CHECKIN_SCHEMA,
}
