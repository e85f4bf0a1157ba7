from dishworth.cli import main

main()
