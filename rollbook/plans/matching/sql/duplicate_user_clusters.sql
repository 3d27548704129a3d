SELECT * FROM user_clusters
