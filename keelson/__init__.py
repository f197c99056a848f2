"""keelson: boat-rental analytics and catalogue extraction on Spark DataFrames.

Two families of jobs live here:

* the rental club's load and analytics: typed bulk loads with a quarantine of
  rejected rows, key / orphan / domain checks, and the club's questions
  ("every", "only", "never", extremes that keep ties, per-group means);
* the catalogue extraction: stored HTML fetches are parsed once on the
  executors, links become joins, pagination chains are followed by pointer
  doubling, and one cleaned product document is built per listing entry.

Everything is expressed with the DataFrame API so Catalyst can prune, push
down and pick join strategies; Python runs on executors only to parse HTML.
"""

__version__ = "0.1.0"
