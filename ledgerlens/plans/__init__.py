"""Named jobs over a tables folder, the whole segmentation job and SQL views."""
