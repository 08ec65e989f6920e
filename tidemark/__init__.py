"""tidemark: change tracking for entity feeds on Apache Spark.

Files of JSON Lines are loaded into an append-only raw log, every record is
fingerprinted, and a type 2 version history is folded run by run.  Current
state is assembled into nested documents, judged against a declarative
contract and exported.  Every step is a DataFrame plan; see README.md.
"""

from tidemark.spec import MEMBERSHIP, PROFILE, ENTITIES, EntitySpec, KeyPart

__all__ = ["EntitySpec", "KeyPart", "PROFILE", "MEMBERSHIP", "ENTITIES"]
