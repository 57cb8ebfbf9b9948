"""Default business parameters for the jobs."""

from datetime import date

# Data extraction date. Anything later is treated as future-dated.
AS_OF = date(2026, 8, 11)

# Sales channel of the physical stores.
STORE_CHANNEL = "pos"

# Loyal customers are the top customers by average order value among those who buy from at least
# this many categories.
LOYAL_MIN_CATEGORIES = 13
LOYAL_CUSTOMERS = 10

# Models are trained on all data before the first test month and evaluated on these months.
TEST_MONTHS = (date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1))
TEST_START = TEST_MONTHS[0]

# Window size, in months, of the moving-average baseline forecast.
BASELINE_WINDOW = 3

# Number of products in each recommendation list.
NUM_RECOMMENDATIONS = 5

# The export whose inferred schema is enforced on later exports.
BASELINE_EXPORT = 1
