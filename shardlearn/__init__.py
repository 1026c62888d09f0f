"""shardlearn: sharded perceptron training and evaluation on Spark DataFrames.

Labelled examples are cut into reproducible shards, each shard runs an
ordered perceptron pass, and the shard weights are averaged after every
epoch, every K epochs or once at the end.  Errors, learning curves,
summaries and comparisons between schedules are ordinary DataFrames.
"""

__version__ = "0.1.0"
