"""Extract the main text of web pages by classifying flat text blocks with a decision tree."""
