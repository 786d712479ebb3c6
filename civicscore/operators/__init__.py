"""DataFrame operators: pure functions from DataFrames (and a :class:`VoterSpec`) to DataFrames."""
