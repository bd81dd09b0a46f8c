"""Build ID mappings, ratings, nearest neighbours and a recommender from goods page clicks."""
