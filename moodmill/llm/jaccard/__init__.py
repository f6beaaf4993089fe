"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Jaccard distance (one minus the similarity) is a metric, and two sets are linked if they are within
distance r. The join operates on distinct sets in this metric space:

1. ``pivots`` selects a pivot from each neighbourhood and assigns each set to its nearest pivot,
   forming Voronoi regions. By the triangle inequality, a set can link into another region only if
   its distance to that pivot is at most the region's radius plus r; such sets are replicated there.
2. ``regions`` recursively splits large, dispersed regions, then runs an exact join in each region.
3. ``components`` computes connected components from all links, and ``join`` reports them per
   document.

Unrelated documents are all at distance 1 from each other, so using a few global pivots would
replicate every set to every region's window. Each set with a neighbour needs a nearby pivot, which
makes too many pivots for a brute-force search. ``shingles`` therefore builds an inverted index of
rare shingles, used to look up the candidate pivots for each set.
"""
