"""Models trained on the linked data and on clerical review labels."""
