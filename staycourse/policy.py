"""Policy constants for the early-warning programme, used as operator defaults."""

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5

# Minimum number of training records for a category to be encoded as its own feature.
MIN_CATEGORY_ROWS = 10
NUM_SELECTED_FEATURES = 30

# Minimum dropout probability for an alert, and the percentage of students counsellors can reach.
ALERT_THRESHOLD = 0.23
CAPACITY_PCT = 30

# Release targets.
MIN_RECALL = 0.75
MIN_PRECISION = 0.50
MIN_CAPTURE = 0.60

# Accepted range of the generalization gap (holdout metric minus training metric).
GENERALIZATION_LIMITS = (-0.03, 0.01)

# Minimum sample sizes; rates for smaller groups are too uncertain to act on.
MIN_GROUP_SIZE = 50
MIN_GROUP_DROPOUTS = 25

# Fairness review limits: the four-fifths rule, and the largest accepted error-rate gap.
PARITY_FLOOR = 0.80
ODDS_GAP_LIMIT = 0.10

# The no-skill model family, which is reported but never selected.
BASELINE_MODEL = "Dummy Baseline"
