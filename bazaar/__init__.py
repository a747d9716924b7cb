"""bazaar: a Spark-native warehouse for marketplace order exports.

Raw exports (orders, buyers, order lines, payments, products, sellers, category
translations, reviews and geolocation samples) arrive as all-text tables. The
library types and cleans them (staging), enriches orders with payment, item and
delivery measures (intermediate), builds four marts (delivered orders, customers,
products, monthly sales), runs data-quality rules on every layer and publishes the
marts only when the gating rules pass.

Every transformation is a plain function from DataFrames to a DataFrame built from
native Spark expressions, so Catalyst sees one plan from scan to sink.
"""

__version__ = "0.1.0"
