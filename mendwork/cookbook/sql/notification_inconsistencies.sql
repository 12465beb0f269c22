SELECT nota, inc1, inc2, inc3 FROM ${classified_notifications}
