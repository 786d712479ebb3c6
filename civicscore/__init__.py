"""civicscore: voter turnout propensity scoring and voter-file analytics on Apache Spark.

The library reads a wide voter file (one row per registration, one text column per
election), works out which elections each voter was eligible for, weights every
election by how few eligible voters took part, totals the weights per voter and
normalizes the totals within cohorts. Around that core it audits and cleans voter
files, works with the long ballot-record feed and the registration change feed
(in batch and as streams), and evaluates scores against observed turnout.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions; see :mod:`civicscore.operators`. Jobs that read a data directory and
write their tables are in :mod:`civicscore.plans`; streaming jobs in
:mod:`civicscore.streaming`.
"""

from civicscore.spec import Election, VoterSpec

__all__ = ["Election", "VoterSpec"]
