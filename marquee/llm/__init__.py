"""Training-data preparation over tables of documents and web pages."""
