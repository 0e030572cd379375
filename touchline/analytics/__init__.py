"""Analytics on the stored data: league tables, ratings, weather effects and fan behaviour."""
