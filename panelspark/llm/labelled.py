"""Labels of some documents, small enough to be sent to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A learner looks at about so many labelled texts at most; their ids take some 50 MB.
MOST_LABELS = 1_000_000
_STEPS = 1 << 20


def sent_labels(labels: DataFrame, most: int = MOST_LABELS) -> DataFrame:
    """``labels`` for a broadcast join on ``doc_id``: the texts stay where they are read.

    Beyond ``most`` rows a hash of the ids chooses about that many of them.
    """
    total = labels.count()
    if total > most:
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < most * _STEPS // total)
    return F.broadcast(labels)
