"""Character classes, image dimensions and default operator settings."""

SIDE = 32
NUM_PIXELS = SIDE * SIDE

# Character classes in label order, and folder names that are aliases for another class.
CLASS_NAMES = "ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789@#$&"
CLASS_ALIASES = {"0": "O"}
NUM_CLASSES = len(CLASS_NAMES)

# Assumed sizes, since the actual size of a stream is not known in advance.
TRAIN_SAMPLES = 50_000
TEST_SAMPLES = 10_000
BATCH_SIZE = 64

SEND_INTERVAL_SECONDS = 3
WINDOW_SECONDS = 4
CHECKPOINT_STEPS = 1_000
