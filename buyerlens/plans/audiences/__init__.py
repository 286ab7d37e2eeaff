"""Jobs that build campaign audiences from served scores."""
