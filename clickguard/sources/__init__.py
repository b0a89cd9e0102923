"""Table readers, CSV record decoding and topic/folder transport."""
