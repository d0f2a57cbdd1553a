"""Streaming jobs.

Each job has a `start_...` function or a class that takes any stream and its directories, plus a function
that takes a session and the input directory and replays the stored table through the job. If the replay
result can be expressed in plain SQL, a `.sql` file with the same name is provided alongside it.

All state is in Spark's state store. Where state can be merged in any order, partial aggregation before
the shuffle mitigates skew from high-volume vehicles. For state that depends on arrival order, see `state`.
"""
