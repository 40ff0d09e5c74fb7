-- The 4,096 most frequent unigram and bigram terms of the race cards with smoothed idf.
{{tfidf_vocabulary_fragment}}
