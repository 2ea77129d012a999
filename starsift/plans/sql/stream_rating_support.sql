-- uses: rating_counts
SELECT * FROM rating_counts WHERE n_ratings >= if(side = 'movie', 300, 1500)
