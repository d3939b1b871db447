"""Jobs for image preprocessing and for preparing and evaluating object detections."""
