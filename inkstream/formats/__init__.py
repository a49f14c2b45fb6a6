"""Per-image helpers that run inside Spark tasks.

Spark's built-in image source only decodes files on disk, whereas large datasets store image bytes in
tables. These decoders support typical scanner and drawing tool output and depend only on NumPy.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from inkstream.formats import png

_MAX_BATCH_VALUES = 4 << 20
