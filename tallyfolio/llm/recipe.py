"""Operator settings shared by the built-in queries and the corpus pipeline."""

TOKENIZER_FILENAME = "byte_bpe_50k.json"
WINDOW = 2048
EOS_TOKEN_ID = 1

# Weights are assigned to sources round-robin. The total budget is 1.5x the corpus size, at most 2 epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

NUM_SHARDS = 16

NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50

# Each rule is (action, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Documents are assigned to folds by a checksum of their id. One fold is held out from language model training.
NUM_FOLDS = 7
HELD_OUT_FOLD = 2
