"""Listing record schema: thirteen string fields, keyed by the listing page URL (``link``)."""

# Record field -> column name in the CSV feed header.
CSV_HEADERS = {
    "title": "Title",
    "price": "Price",
    "make": "Make",
    "model": "Model",
    "fuel": "Fuel",
    "transmission": "Transmission",
    "color": "Color",
    "car_class": "Class",
    "km": "Km",
    "used_since": "Used_since",
    "body_style": "Body_style",
    "city": "City",
    "link": "Link",
}

FIELDS = tuple(CSV_HEADERS)
RECORD_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)

# Extracted from the top of the page; missing values are '' rather than null.
HEADLINE_FIELDS = ("title", "price")
# Extracted from the page's label-value pairs.
LABELLED_FIELDS = tuple(
    field for field in FIELDS if field not in (*HEADLINE_FIELDS, "link")
)
# Labelled fields that are categorical rather than numeric.
CATEGORY_FIELDS = tuple(
    field for field in LABELLED_FIELDS if field not in ("km", "used_since")
)
# Categorical fields that describe a car's specification.
FEATURE_FIELDS = ("fuel", "transmission", "color", "car_class", "body_style")
