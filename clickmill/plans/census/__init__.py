"""Census CSV pipelines: cleaning, sparse feature encoding and high-income classification."""
