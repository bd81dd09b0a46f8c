"""Movie ratings in ``user::movie::rating::seconds`` files: loading, baselines and recommenders."""
