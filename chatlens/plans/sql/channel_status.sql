{{status}}
